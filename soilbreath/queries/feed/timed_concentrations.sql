SELECT * FROM molar_concentration WHERE datetime IS NOT NULL AND concentration IS NOT NULL
