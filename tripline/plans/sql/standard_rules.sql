-- The default process rules. Their parents differ, so their order does not matter.
SELECT * FROM (VALUES
    ('winword.exe', 'powershell', 'high',
        'T1059.001 - PowerShell (Possible phishing macro execution)'),
    ('excel.exe', 'cmd', 'high', 'T1059.003 - Command Shell (Macro execution)'),
    ('chrome.exe', 'psexec', 'critical',
        'T1569.002 - Service Execution (Possible lateral movement)'),
    ('explorer.exe', 'temp', 'high', 'T1036 - Masquerading (Execution from Temp directory)')
) AS rules (parent, child, severity, mitre_technique)
