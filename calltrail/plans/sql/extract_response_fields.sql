SELECT seq, finish_reason,
       left(coalesce(
           regexp_extract_all(response, '(?s)message=Message\(content=''(.*?)'',\s*role=', 1)[1],
           regexp_extract(response, '(?s)content=''(.*?)''', 1)), 500) AS response_preview
FROM feed_writes
