-- The four raw tables stacked and decoded.
WITH wire AS {{raw_rows}} SELECT * FROM {{typed of wire}}
