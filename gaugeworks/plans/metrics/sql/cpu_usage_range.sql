WITH times AS {{whole_minutes}}
SELECT * FROM {{cpu_at_times}}
