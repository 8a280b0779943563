SELECT record_id, ComputerName, src_ip, event_time AS rdp_time
FROM {{login_messages}}
WHERE EventCode = '4624' AND LogonType = '10'
