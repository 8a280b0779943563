SELECT DISTINCT topic_count, grand_total, grand_suspicious FROM {{dashboard_overview}}
