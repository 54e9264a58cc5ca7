-- Messages that have a body, with its text in `body` if it is one JSON object.
SELECT * EXCLUDE (text), CASE WHEN TRY(json_type(text)) = 'OBJECT' THEN text END AS body
FROM (SELECT *, TRY(decode(msg_value)) AS text FROM $input WHERE msg_value IS NOT NULL)
