-- The three list cells decoded, as JSON text.
WITH bound AS (
  SELECT
    CASE WHEN external_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE external_id END AS external_id,
    CASE WHEN email IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE email END AS email,
    CASE WHEN first_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE first_name END AS first_name,
    CASE WHEN phone IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE phone END AS phone,
    CASE WHEN user_type IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE user_type END AS user_type,
    CASE WHEN is_marketing IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE is_marketing END AS is_marketing,
    CASE WHEN signup_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE signup_date END AS signup_date,
    CASE WHEN business IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE business END AS business,
    CASE WHEN applied_business IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE applied_business END AS applied_business,
    CASE WHEN in_progress_business IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE in_progress_business END AS in_progress_business,
    CASE WHEN completed_business IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE completed_business END AS completed_business,
    CASE WHEN is_test IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE is_test END AS is_test,
    CASE WHEN kdt_funnel_stage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE kdt_funnel_stage END AS kdt_funnel_stage,
    CASE WHEN hh_funnel_stage IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE hh_funnel_stage END AS hh_funnel_stage,
    CASE WHEN has_card IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE has_card END AS has_card,
    CASE WHEN birthyear IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE birthyear END AS birthyear,
    CASE WHEN birthday IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE birthday END AS birthday
  FROM profile_extract
), ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars)
SELECT external_id, email, CASE WHEN applied_business IS NULL THEN NULL WHEN starts_with(applied_business, '[') AND json_valid(applied_business) THEN CAST(json(applied_business) AS VARCHAR) WHEN starts_with(applied_business, '[') AND trim(applied_business, '[]') = '' THEN '[]' WHEN starts_with(applied_business, '[') THEN CAST(to_json(list_transform(string_split(trim(applied_business, '[]'), ','), lambda x: trim(trim(x, ws.chars), '"'''))) AS VARCHAR) ELSE CAST(to_json(applied_business) AS VARCHAR) END AS applied_business, CASE WHEN in_progress_business IS NULL THEN NULL WHEN starts_with(in_progress_business, '[') AND json_valid(in_progress_business) THEN CAST(json(in_progress_business) AS VARCHAR) WHEN starts_with(in_progress_business, '[') AND trim(in_progress_business, '[]') = '' THEN '[]' WHEN starts_with(in_progress_business, '[') THEN CAST(to_json(list_transform(string_split(trim(in_progress_business, '[]'), ','), lambda x: trim(trim(x, ws.chars), '"'''))) AS VARCHAR) ELSE CAST(to_json(in_progress_business) AS VARCHAR) END AS in_progress_business, CASE WHEN completed_business IS NULL THEN NULL WHEN starts_with(completed_business, '[') AND json_valid(completed_business) THEN CAST(json(completed_business) AS VARCHAR) WHEN starts_with(completed_business, '[') AND trim(completed_business, '[]') = '' THEN '[]' WHEN starts_with(completed_business, '[') THEN CAST(to_json(list_transform(string_split(trim(completed_business, '[]'), ','), lambda x: trim(trim(x, ws.chars), '"'''))) AS VARCHAR) ELSE CAST(to_json(completed_business) AS VARCHAR) END AS completed_business
FROM bound, ws
