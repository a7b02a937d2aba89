-- Consecutive batches of 50 records: number and size of each.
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
), ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
), cleaned AS (
  SELECT b.*,
         nullif(trim(b.email, ws.chars), '') AS t_email,
         nullif(trim(b.external_id, ws.chars), '') AS t_external_id
  FROM bound b, ws
), attrs AS (
  SELECT t_external_id AS external_id, t_email AS email,
         CASE WHEN starts_with(phone, '010') THEN '+82' || substr(phone, 2) WHEN starts_with(phone, '82') THEN '+' || phone ELSE phone END AS phone,
         CASE WHEN lower(trim(is_marketing, ws.chars)) IN ('t', 'true', 'y', 'yes', '1') THEN true WHEN lower(trim(is_marketing, ws.chars)) IN ('f', 'false', 'n', 'no', '0') THEN false WHEN regexp_full_match(lower(trim(is_marketing, ws.chars)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lower(trim(is_marketing, ws.chars)) AS DOUBLE) <> 0 END AS is_marketing,
         CASE WHEN lower(trim(is_test, ws.chars)) IN ('t', 'true', 'y', 'yes', '1') THEN true WHEN lower(trim(is_test, ws.chars)) IN ('f', 'false', 'n', 'no', '0') THEN false WHEN regexp_full_match(lower(trim(is_test, ws.chars)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lower(trim(is_test, ws.chars)) AS DOUBLE) <> 0 END AS is_test,
         CASE WHEN lower(trim(has_card, ws.chars)) IN ('t', 'true', 'y', 'yes', '1') THEN true WHEN lower(trim(has_card, ws.chars)) IN ('f', 'false', 'n', 'no', '0') THEN false WHEN regexp_full_match(lower(trim(has_card, ws.chars)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lower(trim(has_card, ws.chars)) AS DOUBLE) <> 0 END AS has_card,
         CASE WHEN applied_business IS NULL THEN NULL WHEN starts_with(applied_business, '[') AND json_valid(applied_business) THEN CAST(json(applied_business) AS VARCHAR) WHEN starts_with(applied_business, '[') AND trim(applied_business, '[]') = '' THEN '[]' WHEN starts_with(applied_business, '[') THEN CAST(to_json(list_transform(string_split(trim(applied_business, '[]'), ','), lambda x: trim(trim(x, ws.chars), '"'''))) AS VARCHAR) ELSE CAST(to_json(applied_business) AS VARCHAR) END AS applied_business,
         CASE WHEN in_progress_business IS NULL THEN NULL WHEN starts_with(in_progress_business, '[') AND json_valid(in_progress_business) THEN CAST(json(in_progress_business) AS VARCHAR) WHEN starts_with(in_progress_business, '[') AND trim(in_progress_business, '[]') = '' THEN '[]' WHEN starts_with(in_progress_business, '[') THEN CAST(to_json(list_transform(string_split(trim(in_progress_business, '[]'), ','), lambda x: trim(trim(x, ws.chars), '"'''))) AS VARCHAR) ELSE CAST(to_json(in_progress_business) AS VARCHAR) END AS in_progress_business,
         CASE WHEN completed_business IS NULL THEN NULL WHEN starts_with(completed_business, '[') AND json_valid(completed_business) THEN CAST(json(completed_business) AS VARCHAR) WHEN starts_with(completed_business, '[') AND trim(completed_business, '[]') = '' THEN '[]' WHEN starts_with(completed_business, '[') THEN CAST(to_json(list_transform(string_split(trim(completed_business, '[]'), ','), lambda x: trim(trim(x, ws.chars), '"'''))) AS VARCHAR) ELSE CAST(to_json(completed_business) AS VARCHAR) END AS completed_business,
         birthyear || '-' || substr(birthday, 1, 2) || '-' || substr(birthday, 3) AS dob,
         first_name, user_type, signup_date, business, kdt_funnel_stage, hh_funnel_stage
  FROM cleaned, ws
  WHERE t_email IS NOT NULL OR t_external_id IS NOT NULL
), records AS (
  SELECT external_id, email, phone, applied_business, in_progress_business, completed_business, dob,
    '{' || array_to_string(list_filter([
      CASE WHEN email IS NOT NULL THEN '"email":' || CAST(to_json(email) AS VARCHAR) END,
      CASE WHEN external_id IS NOT NULL THEN '"external_id":' || CAST(to_json(external_id) AS VARCHAR) END,
      CASE WHEN first_name IS NOT NULL THEN '"first_name":' || CAST(to_json(first_name) AS VARCHAR) END,
      CASE WHEN phone IS NOT NULL THEN '"phone":' || CAST(to_json(phone) AS VARCHAR) END,
      CASE WHEN user_type IS NOT NULL THEN '"user_type":' || CAST(to_json(user_type) AS VARCHAR) END,
      CASE WHEN is_marketing IS NOT NULL THEN '"is_marketing":' || CASE WHEN is_marketing THEN 'true' ELSE 'false' END END,
      CASE WHEN signup_date IS NOT NULL THEN '"signup_date":' || CAST(to_json(signup_date) AS VARCHAR) END,
      CASE WHEN business IS NOT NULL THEN '"business":' || CAST(to_json(business) AS VARCHAR) END,
      CASE WHEN applied_business IS NOT NULL THEN '"applied_business":' || applied_business END,
      CASE WHEN in_progress_business IS NOT NULL THEN '"in_progress_business":' || in_progress_business END,
      CASE WHEN completed_business IS NOT NULL THEN '"completed_business":' || completed_business END,
      CASE WHEN is_test IS NOT NULL THEN '"is_test":' || CASE WHEN is_test THEN 'true' ELSE 'false' END END,
      CASE WHEN kdt_funnel_stage IS NOT NULL THEN '"kdt_funnel_stage":' || CAST(to_json(kdt_funnel_stage) AS VARCHAR) END,
      CASE WHEN hh_funnel_stage IS NOT NULL THEN '"hh_funnel_stage":' || CAST(to_json(hh_funnel_stage) AS VARCHAR) END,
      CASE WHEN has_card IS NOT NULL THEN '"has_card":' || CASE WHEN has_card THEN 'true' ELSE 'false' END END,
      CASE WHEN dob IS NOT NULL THEN '"dob":' || CAST(to_json(dob) AS VARCHAR) END
    ], lambda x: x IS NOT NULL), ',') || '}' AS record
  FROM attrs
), ordered AS (
  SELECT record, row_number() OVER (ORDER BY md5(record), record) AS pos FROM records
)
SELECT CAST((pos - 1) // 50 + 1 AS BIGINT) AS batch_no, count(*) AS n_records
FROM ordered
GROUP BY 1
