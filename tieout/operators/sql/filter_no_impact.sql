SELECT * FROM network_feed WHERE impact IS DISTINCT FROM 'None'
