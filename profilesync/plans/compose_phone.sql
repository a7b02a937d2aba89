-- Each account's full phone number.
SELECT _id AS external_id, CASE WHEN country_code = '+82' THEN '+82' || CASE WHEN starts_with(phone, '0') THEN substr(phone, 2) ELSE phone END
              ELSE country_code || phone END AS phone
FROM accounts
