-- Accounts whose composed phone is present but not in international form.
SELECT external_id, phone FROM (
  SELECT _id AS external_id, CASE WHEN country_code = '+82' THEN '+82' || CASE WHEN starts_with(phone, '0') THEN substr(phone, 2) ELSE phone END
              ELSE country_code || phone END AS phone FROM accounts
) p
WHERE phone IS NOT NULL AND phone <> '' AND NOT regexp_full_match(phone, '\+[1-9][0-9]{1,14}')
