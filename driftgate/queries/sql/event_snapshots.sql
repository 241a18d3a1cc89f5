-- The listed snapshots of the event tables.
-- uses: catalog_snapshots
SELECT * FROM catalog_snapshots
WHERE table_name IN ('MEDICAL_EVENTS', 'PHARMACY_EVENTS', 'INPATIENT_EVENTS',
                     'NON_INPATIENT_EVENTS', 'MEDICAL_HEADERS', 'MEDICAL_SERVICE_LINES', 'PHARMACY')
