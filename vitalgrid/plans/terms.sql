-- The terms that all SQL definitions share. They repeat the layout and the recodes on purpose:
-- a rule that is wrong in the library must not be wrong here too.
WITH
codes AS (
    SELECT DISTINCT list_name, cause_field, icdcode
    FROM cause_lists
    WHERE icdcode <> '' AND cause_field IN ('underlying', 'contributing')
),
drug_classes AS (
    SELECT DISTINCT list_name AS drug_class FROM codes WHERE cause_field = 'contributing'
),
opioid_codes AS (SELECT DISTINCT icdcode FROM codes WHERE list_name = 'opioid'),
record_file_lines AS (
    SELECT *, try_cast(file_name[5:8] AS INT) AS year
    FROM death_lines
    WHERE regexp_full_match(file_name, '(?s).{4}[0-9]{4}.*\.txt')
),
data_years AS (SELECT DISTINCT year FROM record_file_lines),
months AS (SELECT range::INT AS month FROM range(1, 13)),
listed AS (SELECT *, floor(fips / 1000)::BIGINT AS state_code FROM counties),
state_codes AS (SELECT DISTINCT state_code FROM listed),

-- What each distinct line of the record files and of the feed says.
sliced AS (
    SELECT
        text,
        text[33:34] AS state_abbr, text[35:37] AS county_text,
        text[61:62] AS edu89, text[63:63] AS edu03,
        text[65:66] AS month_text, text[69:69] AS sex, text[79:80] AS age_text,
        text[146:149] AS underlying, text[150:443] AS contributing,
        text[450:450] AS race_text, text[488:488] AS hispanic_text
    FROM (
        SELECT coalesce(line, '') AS text FROM death_lines
        UNION
        SELECT coalesce(line, '') FROM death_notices
    )
),
typed AS (
    SELECT
        *,
        try_cast(regexp_extract(county_text, '^[0-9]{3}$') AS INT) AS county_fips,
        try_cast(regexp_extract(month_text, '^[0-9]{2}$') AS INT) AS month,
        try_cast(regexp_extract(age_text, '^[0-9]{2}$') AS INT) AS age,
        try_cast(regexp_extract(race_text, '^[0-9]$') AS INT) AS race,
        try_cast(regexp_extract(hispanic_text, '^[0-9]$') AS INT) AS hispanic,
        list_sort(list_distinct([
            e.list_name FOR e IN entries
            IF contains(if(e.cause_field = 'underlying', underlying, contributing), e.icdcode)
        ])) AS lists,
        list_filter(lists, lambda name: list_contains(class_names, name)) AS classes
    FROM
        sliced,
        (SELECT coalesce(list(codes), []) AS entries FROM codes),
        (SELECT coalesce(list(drug_class), []) AS class_names FROM drug_classes)
),
meanings AS (
    SELECT
        typed.* EXCLUDE (entries, class_names),
        state_fips AS state_code,
        state_fips * 1000 + county_fips AS fips,
        list_contains(lists, 'overdose') AS is_overdose,
        list_has_all(lists, ['overdose', 'opioid']) AS is_opioid,
        list_has_all(lists, ['overdose', 'benzo']) AS is_benzo,
        list_sort(list_distinct(regexp_extract_all(contributing, '[A-Z][0-9][0-9][0-9]?')))
            AS mentions,
        CASE sex WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' ELSE 'na' END AS sex_label,
        CASE race WHEN 1 THEN 'white' WHEN 2 THEN 'black' WHEN 4 THEN 'asian' END AS race_label,
        if(hispanic <= 5, 'hispanic', coalesce(race_label, 'other')) AS race_group,
        replace(race_group, 'hispanic', 'hisp') || '_' || nullif(sex_label, 'na') AS race_sex,
        [
            'age_under1', 'age_1-4', 'age_5-14', 'age_15-24', 'age_25-34', 'age_35-44',
            'age_45-54', 'age_55-64', 'age_65-74', 'age_75-84', 'age_85andover', 'age_unk'
        ][age] AS age_label,
        CASE
            WHEN edu89 SIMILAR TO '0[0-8]' OR edu03 = '1' THEN 'edu_8th'
            WHEN edu89 SIMILAR TO '09|1[0-2]' OR edu03 SIMILAR TO '[23]' THEN 'edu_high'
            WHEN edu89 SIMILAR TO '1[3-6]' OR edu03 SIMILAR TO '[4-6]' THEN 'edu_college'
            WHEN edu89 = '17' OR edu03 SIMILAR TO '[78]' THEN 'edu_grad'
            WHEN edu89 = '99' OR edu03 = '9' THEN 'edu_unk'
        END AS education,
        lower(monthname(try(make_date(2000, month, 1)))) AS month_name,
        CASE
            WHEN hispanic + race + month + age IS NULL THEN 'bad_code'
            WHEN state_fips IS NULL THEN 'unknown_state'
            WHEN county_fips IS NULL THEN 'bad_county'
            WHEN state_fips * 1000 + county_fips NOT IN (SELECT c.fips FROM counties c)
                THEN 'unknown_county'
            WHEN month NOT BETWEEN 1 AND 12 THEN 'bad_month'
        END AS reason
    FROM typed LEFT JOIN states USING (state_abbr)
),
records AS (
    SELECT * FROM record_file_lines JOIN meanings ON text = line WHERE replace(line, ' ', '') <> ''
),
well_coded AS (SELECT * FROM records WHERE reason IS DISTINCT FROM 'bad_code'),
deaths AS (SELECT * FROM records WHERE reason IS NULL),
overdoses AS (SELECT * FROM deaths WHERE is_overdose),
opioid_deaths AS (SELECT * FROM deaths WHERE is_opioid),

county_years AS (
    SELECT listed.*, data_years.year, states.state_fips, states.state_abbr, poptot
    FROM listed
    CROSS JOIN data_years
    LEFT JOIN states ON state_name = state
    LEFT JOIN (SELECT DISTINCT * FROM county_population) p
        ON p.fips = listed.fips AND p.year = data_years.year AND p.state_abbr = states.state_abbr
),
grid AS (
    SELECT
        *,
        year * 100 + month AS yearmonth,
        fips * 1000000 + yearmonth AS fips_bymonth,
        year * 12 + month AS t
    FROM county_years, months
),
monthly AS (
    SELECT grid.*, coalesce(n, 0) AS deaths
    FROM grid
    LEFT JOIN (SELECT fips, year, month, count(*) AS n FROM opioid_deaths GROUP BY ALL)
        USING (fips, year, month)
),
yearly AS (
    SELECT
        county_years.*,
        coalesce(n, 0) AS deaths,
        if(poptot > 0, 1e5 * coalesce(n, 0) / poptot, NULL) AS rate
    FROM county_years
    LEFT JOIN (SELECT fips, year, count(*) AS n FROM opioid_deaths GROUP BY ALL) USING (fips, year)
),
covered AS (SELECT * FROM yearly WHERE poptot > 0),
strata AS (
    SELECT s.*, coalesce(n, 0) AS deaths
    FROM (
        SELECT DISTINCT fips, state_code, year, sex, race_group, age, by_age[age] AS persons
        FROM population_strata JOIN listed USING (fips) JOIN data_years USING (year)
        CROSS JOIN range(1, 12) bands(age)
        WHERE sex IN ('M', 'F')
            AND race_group IN ('hispanic', 'white', 'black', 'asian', 'other')
            AND by_age[age] > 0
    ) s
    LEFT JOIN (
        SELECT fips, year, sex, race_group, age, count(*) AS n FROM opioid_deaths GROUP BY ALL
    ) USING (fips, year, sex, race_group, age)
),
neighbors AS (
    SELECT *
    FROM (
        SELECT fips, neighbor_fips AS neighbor FROM county_borders
        UNION
        SELECT neighbor_fips, fips FROM county_borders
    ) b
    WHERE fips <> neighbor
        AND fips IN (SELECT c.fips FROM counties c)
        AND neighbor IN (SELECT c.fips FROM counties c)
),

-- Every breakdown of every cell, for the drugs that have a panel of their own.
panel_cells AS (
    SELECT
        g.*,
        count(line_id) AS total,
        count(*) FILTER (race_label = 'asian') AS asian,
        count(*) FILTER (race_label = 'black') AS black,
        count(*) FILTER (race_label = 'white') AS white,
        count(*) FILTER (race_group = 'asian') AS only_asian,
        count(*) FILTER (race_group = 'black') AS only_black,
        count(*) FILTER (race_group = 'other') AS only_other,
        count(*) FILTER (race_group = 'white') AS only_white,
        count(*) FILTER (race_group = 'hispanic') AS hispanic,
        count(*) FILTER (sex_label = 'female') AS female,
        count(*) FILTER (sex_label = 'male') AS male,
        count(*) FILTER (sex_label = 'na') AS na,
        count(*) FILTER (race_sex = 'asian_female') AS asian_female,
        count(*) FILTER (race_sex = 'asian_male') AS asian_male,
        count(*) FILTER (race_sex = 'black_female') AS black_female,
        count(*) FILTER (race_sex = 'black_male') AS black_male,
        count(*) FILTER (race_sex = 'hisp_female') AS hisp_female,
        count(*) FILTER (race_sex = 'hisp_male') AS hisp_male,
        count(*) FILTER (race_sex = 'other_female') AS other_female,
        count(*) FILTER (race_sex = 'other_male') AS other_male,
        count(*) FILTER (race_sex = 'white_female') AS white_female,
        count(*) FILTER (race_sex = 'white_male') AS white_male,
        count(*) FILTER (age = 1) AS age_under1,
        count(*) FILTER (age = 2) AS age_1_4,
        count(*) FILTER (age = 3) AS age_5_14,
        count(*) FILTER (age = 4) AS age_15_24,
        count(*) FILTER (age = 5) AS age_25_34,
        count(*) FILTER (age = 6) AS age_35_44,
        count(*) FILTER (age = 7) AS age_45_54,
        count(*) FILTER (age = 8) AS age_55_64,
        count(*) FILTER (age = 9) AS age_65_74,
        count(*) FILTER (age = 10) AS age_75_84,
        count(*) FILTER (age = 11) AS age_85andover,
        count(*) FILTER (age = 12) AS age_unk,
        count(*) FILTER (education = 'edu_8th') AS edu_8th,
        count(*) FILTER (education = 'edu_high') AS edu_high,
        count(*) FILTER (education = 'edu_college') AS edu_college,
        count(*) FILTER (education = 'edu_grad') AS edu_grad,
        count(*) FILTER (education = 'edu_unk') AS edu_unk
    FROM (SELECT *, unnest(['opioid', 'benzo', 'stimulant']) AS drug FROM grid) g
    LEFT JOIN (SELECT *, unnest(lists) AS drug FROM overdoses) d USING (fips, year, month, drug)
    GROUP BY ALL
),

notices AS (
    SELECT
        n.*,
        meanings.* EXCLUDE (month),
        year(died_at)::INT AS year,
        month(died_at)::INT AS month,
        kind <> 'void' AND died_at IS NOT NULL AND reason IS NULL AS reports
    FROM (SELECT DISTINCT * FROM death_notices) n JOIN meanings ON text = coalesce(line, '')
),
current_notices AS (
    SELECT DISTINCT ON (certificate_id) * FROM notices ORDER BY revision DESC, notice_id DESC
),
provisional_deaths AS (SELECT * FROM current_notices WHERE reports),

archive_cells AS (
    SELECT
        file_name,
        line_no,
        [
            if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS cells
    FROM (
        SELECT *, if(line_no = 1, regexp_replace(line, '^\x{FEFF}', ''), line) AS text
        FROM archive_lines
    )
    WHERE regexp_full_match(text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*')
),
archive_rows AS (
    SELECT * REPLACE (year::INT AS year, month::INT AS month)
    FROM (
        SELECT
            body.*,
            head.cells AS header,
            [
                try_cast(regexp_extract(cell, '^([0-9]{1,15})(\.0)?$', 1) AS BIGINT)
                FOR cell IN body.cells
            ] AS numbers,
            numbers[list_position(header, 'fips')] AS fips,
            numbers[list_position(header, 'year')] AS year,
            numbers[list_position(header, 'month')] AS month,
            numbers[list_position(header, 'opioid_death')] AS opioid_death
        FROM archive_cells body JOIN archive_cells head USING (file_name)
        WHERE head.line_no = 1 AND body.line_no > 1 AND len(body.cells) = len(head.cells)
    )
    WHERE fips IS NOT NULL AND year <= 9999 AND month BETWEEN 1 AND 12
)
