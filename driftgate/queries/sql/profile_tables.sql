-- The tables of the built-in profiles, with the columns and labels of their checks.
SELECT *,
       if(profile = 'ht', ['patient_token_1', 'patient_token_2'], ['patient_id'])
           AS patient_columns,
       event_id IS NOT NULL OR dates IS NOT NULL OR starts_with(table_name, 'PATIENT_')
           AS has_patients,
       table_name IN ('ALLOWED_AMOUNTS', 'VISIT_SUMMARIES') AS optional
FROM (
    SELECT * FROM (VALUES
        ('plaid', 'MEDICAL_EVENTS', 'medical_event_id', 'medical',
         ['service_date'], 'MAX SERVICE_DATE', 'SERVICE DATE'),
        ('plaid', 'PHARMACY_EVENTS', 'pharmacy_event_id', 'pharmacy',
         ['fill_date'], 'MAX FILL_DATE', 'RX FILL DATE'),
        ('krd', 'INPATIENT_EVENTS', 'utilization_id', 'inpatient',
         ['claim_through_date', 'discharge_date', 'claim_from_date', 'admit_date'],
         'MAX INPATIENT DATE', 'INPATIENT DATE'),
        ('krd', 'NON_INPATIENT_EVENTS', 'utilization_id', 'non_inpatient',
         ['service_date'], 'MAX NON_INPATIENT SERVICE_DATE', 'NON_INPATIENT SERVICE DATE'),
        ('krd', 'PHARMACY_EVENTS', 'pharmacy_event_id', 'rx',
         ['fill_date'], 'MAX RX FILL_DATE', 'RX FILL DATE'),
        ('ht', 'MEDICAL_HEADERS', 'encounter_key', 'headers', NULL, NULL, NULL),
        ('ht', 'MEDICAL_SERVICE_LINES', NULL, NULL,
         ['service_to', 'service_from', 'date_of_service'],
         'MAX SERVICE_LINE DATE', 'SERVICE LINE DATE'),
        ('ht', 'PHARMACY', 'claim_id', 'pharmacy',
         ['fill_date'], 'MAX RX FILL_DATE', 'RX FILL DATE')
    ) AS events(profile, table_name, event_id, prefix, dates, label, bucket)
    UNION ALL BY NAME
    SELECT profile, unnest(names) AS table_name FROM (VALUES
        ('plaid', ['PATIENT_DEMOGRAPHICS', 'PATIENT_ENROLLMENT', 'PATIENT_GEOGRAPHY', 'PLANS',
                   'PROVIDERS']),
        ('krd', ['PATIENT_DEMOGRAPHICS', 'PATIENT_GEOGRAPHY', 'PATIENT_INSURANCE',
                 'PATIENT_MORTALITY', 'PROVIDERS']),
        ('ht', ['PATIENT_ENROLLMENT', 'PATIENT_SUMMARIES', 'PLANS', 'PAYERS', 'PROVIDER_SUMMARIES',
                'ALLOWED_AMOUNTS', 'VISIT_SUMMARIES'])
    ) AS others(profile, names)
)
