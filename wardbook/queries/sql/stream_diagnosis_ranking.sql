WITH discharges AS {{clean_discharge_rows}} FROM {{diagnosis_ranking}}
