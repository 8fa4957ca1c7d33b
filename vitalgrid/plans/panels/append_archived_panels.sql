WITH respelled AS (
    SELECT
        *,
        [
            CASE
                WHEN name = 'age_notstated' THEN 'age_unk'
                WHEN starts_with(name, 'age_') THEN replace(name, '-', '_')
                ELSE name
            END
            FOR name IN header
        ] AS names
    FROM archive_rows
)
SELECT
    file_name, line_no, fips,
    nullif(cells[list_position(names, 'county')], '') AS county,
    nullif(cells[list_position(names, 'state')], '') AS state,
    year, month, opioid_death,
    numbers[list_position(names, 'asian')] AS asian,
    numbers[list_position(names, 'black')] AS black,
    numbers[list_position(names, 'white')] AS white,
    numbers[list_position(names, 'hispanic')] AS hispanic,
    numbers[list_position(names, 'female')] AS female,
    numbers[list_position(names, 'male')] AS male,
    numbers[list_position(names, 'na')] AS na,
    numbers[list_position(names, 'age_under1')] AS age_under1,
    numbers[list_position(names, 'age_1_4')] AS age_1_4,
    numbers[list_position(names, 'age_5_14')] AS age_5_14,
    numbers[list_position(names, 'age_15_24')] AS age_15_24,
    numbers[list_position(names, 'age_25_34')] AS age_25_34,
    numbers[list_position(names, 'age_35_44')] AS age_35_44,
    numbers[list_position(names, 'age_45_54')] AS age_45_54,
    numbers[list_position(names, 'age_55_64')] AS age_55_64,
    numbers[list_position(names, 'age_65_74')] AS age_65_74,
    numbers[list_position(names, 'age_75_84')] AS age_75_84,
    numbers[list_position(names, 'age_85andover')] AS age_85andover,
    numbers[list_position(names, 'age_unk')] AS age_unk
FROM respelled
