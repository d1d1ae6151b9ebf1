-- The key and called name in each metadata text, respelled as JSON token by token. This covers
-- printed lists, tuples, dicts and strings, but no sets, bytes or eight-digit escapes.
SELECT raw_metadata,
       if(json_type(doc, '$.user_api_key_alias') = 'VARCHAR', doc ->> '$.user_api_key_alias', NULL)
           AS key_alias,
       if(json_type(doc, '$.model_group') = 'VARCHAR', doc ->> '$.model_group', NULL) AS called_name
FROM (
    SELECT raw_metadata, try_cast(array_to_string(list_transform(
        regexp_extract_all(raw_metadata, '''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*"|\w+|.'),
        lambda token: CASE
            WHEN length(token) > 1 AND token[1] IN ('''', '"')
                THEN '"' || replace(replace(replace(replace(token[2:-2],
                    '\\', '\u005c'), '\''', ''''), '"', '\"'), '\x', '\u00') || '"'
            WHEN token = 'None' THEN 'null'
            WHEN token IN ('True', 'False') THEN lower(token)
            WHEN regexp_matches(token, '^[A-Za-z]') THEN '?'
            ELSE translate(token, '()', '[]')
        END), '') AS JSON) AS doc
    FROM (SELECT raw_metadata FROM audit_logs UNION SELECT new_image.metadata.S FROM call_changes)
)
