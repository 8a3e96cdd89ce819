-- The cleaned text of every judgment row.
SELECT judgment_id, lower(replace(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''), 'https?://[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', '', 'g'), '[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]', '', 'g'), '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), 'İ', 'i' || chr(775))) AS text_clean FROM judgments
