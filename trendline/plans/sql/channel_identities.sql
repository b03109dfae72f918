SELECT DISTINCT channel_id, channel_name, channel_logo_url FROM channel_info
WHERE channel_market = 'PL' AND updated_at <= DATE '2024-04-01'
