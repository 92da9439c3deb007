-- Every landed line as a delimited text table cuts it, in DuckDB's dialect.
SELECT nullif(cells[1], '\N') AS age,
       nullif(cells[2], '\N') AS bmi,
       nullif(cells[3], '\N') AS bloodglucose_level,
       nullif(cells[4], '\N') AS gender,
       nullif(cells[5], '\N') AS hba1c_level,
       nullif(cells[6], '\N') AS heart_disease,
       nullif(cells[7], '\N') AS hypertension,
       nullif(cells[8], '\N') AS id,
       nullif(cells[9], '\N') AS name,
       nullif(cells[10], '\N') AS smoking_history
FROM (SELECT string_split(line_text, ',') AS cells FROM landing_lines)
