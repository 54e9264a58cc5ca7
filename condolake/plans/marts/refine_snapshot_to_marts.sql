WITH exported AS {{export_rows}} SELECT * FROM {{marts of exported}}
