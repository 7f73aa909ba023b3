-- The earliest ICU stay of each admission.
SELECT hadm_id, first(stay_id ORDER BY intime NULLS LAST, stay_id) AS stay_id
FROM icustays
GROUP BY hadm_id
