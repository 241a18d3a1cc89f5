-- The drug claims without resends.
SELECT DISTINCT db_name, schema_name, suffix, claim_id, patient_token_1, patient_token_2, fill_date,
                feed, provider_id, code, paid_cents
FROM pharmacy
