SELECT upload_id, report, as_of, nullif(regexp_extract(receipt, 'media_id=([^,)]*)', 1), '') AS media_id
FROM upload_receipts
