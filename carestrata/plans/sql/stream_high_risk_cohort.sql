-- The stream has to end with exactly what the batch computes.
FROM high_risk_patients
