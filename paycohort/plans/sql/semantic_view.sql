SELECT id AS professionnel_id, state AS etat, specialty AS specialite, manufacturer AS laboratoire, amount AS montant,
       nature, program_year AS annee
FROM clean_rows
