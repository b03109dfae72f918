SELECT * FROM channel_info WHERE channel_market = 'PL'
