SELECT * FROM {{geo_alerts}}
