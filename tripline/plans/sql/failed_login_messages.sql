SELECT record_id, ComputerName, src_ip, event_time FROM {{login_messages}} WHERE NOT success
