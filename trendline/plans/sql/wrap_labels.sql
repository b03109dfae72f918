WITH n AS (SELECT DISTINCT channel_name FROM channel_info),
w AS (
  SELECT channel_name,
         list_filter(regexp_split_to_array(channel_name, '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'), lambda x: x <> '') AS pieces
  FROM n)
SELECT channel_name, array_to_string(pieces, chr(10)) AS label, CAST(len(pieces) AS INTEGER) AS words FROM w
