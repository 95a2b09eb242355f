SELECT * FROM (
    VALUES ('resignation_usb', 'Resignation Usb'), ('odd_hour_download', 'Odd Hour Download'),
           ('odd_hour_usb', 'Odd Hour Usb'), ('unusual_location', 'Unusual Location'),
           ('outside_dept_access', 'Outside Dept Access')
) AS titles(scenario, title)
