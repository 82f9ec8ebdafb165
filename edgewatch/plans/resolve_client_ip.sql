-- Each API request keyed by its client: X-Real-IP, else X-Forwarded-For, else the peer address.
SELECT seq,
  timezone('UTC', ts) AS ts,
  method,
  path,
  coalesce(nullif(x_real_ip, ''), nullif(x_forwarded_for, ''), nullif(remote_addr, ''), '') AS ip
FROM api_requests
