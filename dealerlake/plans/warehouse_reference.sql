-- Reference statement of the full warehouse load in DuckDB SQL, used by the
-- tests to check the Spark load. It is the body of a WITH clause over the raw
-- tables catalog_documents, prospect_records, registration_file_rows,
-- co2_sheet_rows and client_file_rows, defining w_catalog_car,
-- w_brand_co2_emissions, w_customer_car_registration, w_dealer_customer and
-- w_customer_marketing.
docs AS (
    SELECT doc_id,
           upper(regexp_replace(marque, 'Hyunda.', 'Hyundai', 'g')) AS brand,
           upper(nom) AS name,
           CAST(trunc(TRY_CAST(puissance AS DOUBLE)) AS INTEGER) AS power,
           CASE longueur WHEN 'courte' THEN 'short' WHEN 'moyenne' THEN 'medium' WHEN 'longue' THEN 'long'
                WHEN 'très longue' THEN 'very_long' ELSE 'unknown' END AS length,
           CAST(trunc(TRY_CAST(nb_places AS DOUBLE)) AS INTEGER) AS seating_capacity,
           CAST(trunc(TRY_CAST(nb_portes AS DOUBLE)) AS INTEGER) AS number_doors,
           CASE couleur WHEN 'blanc' THEN 'white' WHEN 'bleu' THEN 'blue' WHEN 'gris' THEN 'grey'
                WHEN 'noir' THEN 'black' WHEN 'rouge' THEN 'red' ELSE 'unknown' END AS color,
           CASE lower(occasion) WHEN 'true' THEN true WHEN 'false' THEN false END AS used,
           TRY_CAST(prix AS DECIMAL(18,2)) AS price
    FROM catalog_documents
),
regs AS (
    SELECT row_seq, upper(immatriculation) AS registration_id,
           upper(regexp_replace(marque, 'Hyunda.', 'Hyundai', 'g')) AS brand,
           upper(nom) AS name,
           CAST(trunc(TRY_CAST(puissance AS DOUBLE)) AS INTEGER) AS power,
           CASE longueur WHEN 'courte' THEN 'short' WHEN 'moyenne' THEN 'medium' WHEN 'longue' THEN 'long'
                WHEN 'très longue' THEN 'very_long' ELSE longueur END AS length,
           CAST(trunc(TRY_CAST(nb_places AS DOUBLE)) AS INTEGER) AS seating_capacity,
           CAST(trunc(TRY_CAST(nb_portes AS DOUBLE)) AS INTEGER) AS number_doors,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(couleur,
               'blanc', 'white', 'g'), 'bleu', 'blue', 'g'), 'gris', 'grey', 'g'), 'noir', 'black', 'g'),
               'rouge', 'red', 'g') AS color,
           CASE lower(occasion) WHEN 'true' THEN true WHEN 'false' THEN false END AS used,
           TRY_CAST(prix AS DECIMAL(18,2)) AS price
    FROM registration_file_rows
    WHERE immatriculation IS NOT NULL AND marque IS NOT NULL AND nom IS NOT NULL AND puissance IS NOT NULL
      AND longueur IS NOT NULL AND nb_places IS NOT NULL AND nb_portes IS NOT NULL AND couleur IS NOT NULL
      AND occasion IS NOT NULL AND prix IS NOT NULL
),
car_lines AS (
    SELECT brand, name, power, length, seating_capacity, number_doors, color, used, price,
           0 AS src, doc_id AS k, CAST(0 AS BIGINT) AS n
    FROM docs
    UNION ALL
    SELECT brand, name, power, length, seating_capacity, number_doors, color, used, price,
           2 AS src, '' AS k, row_seq AS n
    FROM regs WHERE length(registration_id) <= 16
),
valid_car_lines AS (
    SELECT * FROM car_lines
    WHERE brand IS NOT NULL AND name IS NOT NULL AND power IS NOT NULL AND length IS NOT NULL
      AND seating_capacity IS NOT NULL AND number_doors IS NOT NULL AND color IS NOT NULL AND price IS NOT NULL
      AND length(brand) <= 32 AND length(name) <= 255 AND power BETWEEN 50 AND 1500
      AND seating_capacity BETWEEN 2 AND 9 AND number_doors BETWEEN 3 AND 5 AND price BETWEEN 5000 AND 150000
      AND length IN ('short', 'medium', 'long', 'very_long') AND color IN ('white', 'blue', 'grey', 'black', 'red')
),
ranked_car_lines AS (
    SELECT *,
           row_number() OVER (PARTITION BY brand, name, power, length, seating_capacity, number_doors, color, used
                              ORDER BY src DESC, k DESC, n DESC) AS last_rank,
           row_number() OVER (PARTITION BY brand, name, power, length, seating_capacity, number_doors, color, used
                              ORDER BY src, k, n) AS first_rank
    FROM valid_car_lines
),
car_keys AS (
    SELECT l.brand, l.name, l.power, l.length, l.seating_capacity, l.number_doors, l.color, l.used, l.price,
           f.src AS first_src, f.k AS first_k, f.n AS first_n
    FROM ranked_car_lines l
    JOIN ranked_car_lines f
      ON f.first_rank = 1 AND l.brand = f.brand AND l.name = f.name AND l.power = f.power AND l.length = f.length
     AND l.seating_capacity = f.seating_capacity AND l.number_doors = f.number_doors AND l.color = f.color
     AND l.used IS NOT DISTINCT FROM f.used
    WHERE l.last_rank = 1
),
co2_text AS (
    SELECT row_seq, marque_modele,
           regexp_replace(bonus_malus, '€.*', '') AS bm_cut,
           rejets_co2,
           regexp_replace(cout_energie, '€.*', '') AS ec_cut
    FROM co2_sheet_rows
    WHERE c0 IS NOT NULL AND marque_modele IS NOT NULL AND bonus_malus IS NOT NULL AND rejets_co2 IS NOT NULL
      AND cout_energie IS NOT NULL
),
co2_rows AS (
    SELECT row_seq,
           upper(replace(split_part(marque_modele, ' ', 1), '"', '')) AS brand,
           upper(replace(regexp_replace(marque_modele, '[A-Z]+\s(.+)', '\1', 'g'), '"', '')) AS car_name,
           TRY_CAST(regexp_replace(CASE WHEN bm_cut = '-' THEN '0' ELSE bm_cut END,
                                   '[' || chr(194) || chr(160) || ' "]', '', 'g') AS DECIMAL(18,2)) AS bonus_malus,
           TRY_CAST(rejets_co2 AS DECIMAL(18,2)) AS co2_emissions,
           TRY_CAST(regexp_replace(CASE WHEN ec_cut = '-' THEN '0' ELSE ec_cut END,
                                   '[' || chr(194) || chr(160) || ' "]', '', 'g') AS DECIMAL(18,2)) AS energy_cost
    FROM co2_text
),
w_brand_co2_emissions AS (
    SELECT brand, car_name, bonus_malus, co2_emissions, energy_cost FROM (
        SELECT *, row_number() OVER (PARTITION BY brand, car_name ORDER BY row_seq DESC) AS rk
        FROM co2_rows
        WHERE length(brand) <= 32 AND length(car_name) <= 255
          AND (bonus_malus IS NULL OR bonus_malus BETWEEN -15000 AND 15000)
          AND (co2_emissions IS NULL OR co2_emissions BETWEEN 0 AND 500)
          AND (energy_cost IS NULL OR energy_cost BETWEEN 0 AND 2000)
    ) WHERE rk = 1
),
brand_sums AS (
    SELECT brand,
           CAST(sum(bonus_malus * 100) AS HUGEINT) AS s_bm, count(bonus_malus) AS c_bm,
           CAST(sum(co2_emissions * 100) AS HUGEINT) AS s_co2, count(co2_emissions) AS c_co2,
           CAST(sum(energy_cost * 100) AS HUGEINT) AS s_ec, count(energy_cost) AS c_ec
    FROM w_brand_co2_emissions GROUP BY brand
),
brand_avg AS (
    -- exact mean of cents, rounded half away from zero to 6 decimal places
    SELECT brand,
           CASE WHEN c_bm > 0 THEN CAST(CAST(sign(s_bm) * ((abs(s_bm) * 20000 + c_bm) // (2 * c_bm)) AS DECIMAL(22,0))
                * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) END AS bonus_malus,
           CASE WHEN c_co2 > 0 THEN CAST(CAST(sign(s_co2) * ((abs(s_co2) * 20000 + c_co2) // (2 * c_co2)) AS DECIMAL(22,0))
                * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) END AS co2_emissions,
           CASE WHEN c_ec > 0 THEN CAST(CAST(sign(s_ec) * ((abs(s_ec) * 20000 + c_ec) // (2 * c_ec)) AS DECIMAL(22,0))
                * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(22,6)) END AS energy_cost
    FROM brand_sums
),
w_catalog_car AS (
    SELECT CAST(row_number() OVER (ORDER BY c.first_src, c.first_k, c.first_n) AS BIGINT) AS id,
           CAST(NULL AS INTEGER) AS category_id,
           c.brand, c.name, c.power, c.length, c.seating_capacity, c.number_doors, c.color, c.used, c.price,
           a.bonus_malus, a.co2_emissions, a.energy_cost
    FROM car_keys c LEFT JOIN brand_avg a ON a.brand = c.brand
),
valid_regs AS (
    SELECT r.* FROM regs r
    WHERE length(r.registration_id) <= 16 AND r.brand IS NOT NULL AND r.name IS NOT NULL AND r.power IS NOT NULL
      AND r.length IS NOT NULL AND r.seating_capacity IS NOT NULL AND r.number_doors IS NOT NULL
      AND r.color IS NOT NULL AND r.price IS NOT NULL
      AND length(r.brand) <= 32 AND length(r.name) <= 255 AND r.power BETWEEN 50 AND 1500
      AND r.seating_capacity BETWEEN 2 AND 9 AND r.number_doors BETWEEN 3 AND 5 AND r.price BETWEEN 5000 AND 150000
      AND r.length IN ('short', 'medium', 'long', 'very_long') AND r.color IN ('white', 'blue', 'grey', 'black', 'red')
),
first_regs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY registration_id ORDER BY row_seq) AS rk FROM valid_regs
    ) WHERE rk = 1
),
w_customer_car_registration AS (
    SELECT f.registration_id, c.id AS car_id
    FROM first_regs f
    LEFT JOIN w_catalog_car c
      ON c.brand = f.brand AND c.name = f.name AND c.power = f.power AND c.length = f.length
     AND c.seating_capacity = f.seating_capacity AND c.number_doors = f.number_doors AND c.color = f.color
     AND c.used IS NOT DISTINCT FROM f.used
),
clients AS (
    SELECT row_seq,
           CAST(trunc(TRY_CAST(age AS DOUBLE)) AS INTEGER) AS age,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(sexe,
               'Masculin', 'M', 'g'), 'F.minin', 'F', 'g'), 'Homme', 'M', 'g'), 'Femme', 'F', 'g') AS gender,
           TRY_CAST(taux AS DECIMAL(18,2)) AS debt_rate,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
               situation_familiale, 'C.libataire', 'single', 'g'), 'Divorc.e', 'divorced', 'g'),
               'En Couple', 'couple', 'g'), 'Mari.+', 'married', 'g'), 'Seule', 'single', 'g'),
               'Seul', 'single', 'g') AS marital_status,
           CAST(trunc(TRY_CAST(nb_enfants_acharge AS DOUBLE)) AS INTEGER) AS dependent_children,
           CASE lower(deuxieme_voiture) WHEN 'true' THEN true WHEN 'false' THEN false END AS has_second_car,
           upper(immatriculation) AS current_registration_id
    FROM client_file_rows
    WHERE age IS NOT NULL AND sexe IS NOT NULL AND taux IS NOT NULL AND situation_familiale IS NOT NULL
      AND nb_enfants_acharge IS NOT NULL AND deuxieme_voiture IS NOT NULL AND immatriculation IS NOT NULL
      AND sexe NOT IN ('', '?', 'è', ' ', 'N/D') AND situation_familiale NOT IN ('', '?', 'è', ' ', 'N/D')
      AND deuxieme_voiture NOT IN ('', '?')
      AND age NOT IN ('', '?', ' ', '-1') AND taux NOT IN ('', '?', ' ', '-1')
      AND nb_enfants_acharge NOT IN ('', '?', ' ', '-1')
),
valid_clients AS (
    SELECT *, CAST(round(CAST(debt_rate AS DOUBLE) / 0.3, 2) AS DECIMAL(18,2)) AS income
    FROM clients
    WHERE marital_status IN ('single', 'couple', 'married', 'divorced', 'widowed') AND gender IN ('M', 'F')
      AND (age IS NULL OR age BETWEEN 18 AND 100) AND (debt_rate IS NULL OR debt_rate >= 0)
      AND (dependent_children IS NULL OR dependent_children >= 0)
      AND (current_registration_id IS NULL
           OR current_registration_id IN (SELECT registration_id FROM w_customer_car_registration))
),
ranked_clients AS (
    SELECT *,
           row_number() OVER (PARTITION BY age, gender, debt_rate, marital_status, dependent_children, has_second_car
                              ORDER BY row_seq DESC) AS last_rank,
           min(row_seq) OVER (PARTITION BY age, gender, debt_rate, marital_status, dependent_children, has_second_car)
               AS first_seq
    FROM valid_clients
),
w_dealer_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY first_seq) AS BIGINT) AS customer_id,
           age, gender, debt_rate, income, marital_status, dependent_children, has_second_car, current_registration_id
    FROM ranked_clients WHERE last_rank = 1
),
records AS (
    SELECT seq, value,
           json_valid(value) AND json_type(value) = 'OBJECT'
           AND list_has_all(json_keys(value), ['age', 'sexe', 'taux', 'situationFamiliale', 'nbEnfantsAcharge', '2eme voiture'])
               AS complete
    FROM prospect_records
),
record_fields AS (
    SELECT seq,
           json_extract_string(value, '$.age') AS age_t, json_type(value, '$.age') AS age_type,
           json_extract_string(value, '$.sexe') AS sexe,
           json_extract_string(value, '$.taux') AS taux_t,
           json_extract_string(value, '$.situationFamiliale') AS status_t,
           json_extract_string(value, '$.nbEnfantsAcharge') AS kids_t, json_type(value, '$.nbEnfantsAcharge') AS kids_type,
           json_extract_string(value, '$."2eme voiture"') AS car_t, json_type(value, '$."2eme voiture"') AS car_type
    FROM records WHERE complete
),
kept_records AS (
    SELECT * FROM record_fields
    WHERE coalesce(age_t NOT IN ('', '?', 'è', ' ', 'N/D'), true) AND coalesce(sexe NOT IN ('', '?', 'è', ' ', 'N/D'), true)
      AND coalesce(taux_t NOT IN ('', '?', 'è', ' ', 'N/D'), true) AND coalesce(status_t NOT IN ('', '?', 'è', ' ', 'N/D'), true)
      AND coalesce(kids_t NOT IN ('', '?', 'è', ' ', 'N/D'), true) AND coalesce(car_t NOT IN ('', '?', 'è', ' ', 'N/D'), true)
),
typed_records AS (
    SELECT seq,
           CASE WHEN age_type = 'VARCHAR' THEN
                    CASE WHEN regexp_full_match(age_t, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(age_t) AS INTEGER) END
                ELSE CAST(trunc(TRY_CAST(age_t AS DOUBLE)) AS INTEGER) END AS age,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(sexe,
               'Masculin', 'M', 'g'), 'F.minin', 'F', 'g'), 'Homme', 'M', 'g'), 'Femme', 'F', 'g') AS gender,
           CAST(TRY_CAST(trim(taux_t) AS DOUBLE) AS DECIMAL(18,2)) AS debt_rate,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
               status_t, 'C.libataire', 'single', 'g'), 'Divorc.e', 'divorced', 'g'),
               'En Couple', 'couple', 'g'), 'Mari.+', 'married', 'g'), 'Seule', 'single', 'g'),
               'Seul', 'single', 'g') AS marital_status,
           CASE WHEN kids_type = 'VARCHAR' THEN
                    CASE WHEN regexp_full_match(kids_t, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(kids_t) AS INTEGER) END
                ELSE CAST(trunc(TRY_CAST(kids_t AS DOUBLE)) AS INTEGER) END AS dependent_children,
           coalesce(car_type = 'VARCHAR' AND lower(car_t) = 'true', false) AS has_second_car
    FROM kept_records
),
valid_records AS (
    SELECT *, CAST(round(CAST(debt_rate AS DOUBLE) / 0.3, 2) AS DECIMAL(18,2)) AS income
    FROM typed_records
    WHERE age IS NOT NULL AND dependent_children IS NOT NULL AND debt_rate IS NOT NULL
      AND marital_status IN ('single', 'couple', 'married', 'divorced', 'widowed') AND gender IN ('M', 'F')
      AND age >= 18 AND dependent_children >= 0
),
ranked_records AS (
    SELECT *,
           row_number() OVER (PARTITION BY age, gender, debt_rate, marital_status, dependent_children, has_second_car
                              ORDER BY seq DESC) AS last_rank,
           min(seq) OVER (PARTITION BY age, gender, debt_rate, marital_status, dependent_children, has_second_car)
               AS first_seq
    FROM valid_records
),
w_customer_marketing AS (
    SELECT CAST(row_number() OVER (ORDER BY first_seq) AS BIGINT) AS id,
           age, gender, debt_rate, income, marital_status, dependent_children, has_second_car
    FROM ranked_records WHERE last_rank = 1
)
