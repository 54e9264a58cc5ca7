WITH live AS {{merged_rows}} SELECT * FROM {{marts of live}}
