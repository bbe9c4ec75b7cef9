WITH discharges AS {{resolved_staging}} FROM {{county_burden}}
