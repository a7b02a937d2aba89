-- Exported ids without an account; white space and missing-value tokens as the uploader takes them.
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' '
         || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
         || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
         || chr(8239) || chr(8287) || chr(12288) AS chars
), tokens AS (
  SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                 '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS token
), records AS (
  SELECT nullif(trim(CASE WHEN external_id NOT IN (FROM tokens) THEN external_id END, chars), '') AS external_id,
         nullif(trim(CASE WHEN email NOT IN (FROM tokens) THEN email END, chars), '') AS email
  FROM profile_extract, ws
)
SELECT external_id, coalesce(list_sort(list(DISTINCT email) FILTER (WHERE email IS NOT NULL)), []) AS emails
FROM records
WHERE external_id IS NOT NULL AND external_id NOT IN (SELECT trim(_id, chars) FROM accounts, ws)
GROUP BY external_id
