"""Input table schemas. Timestamps are in UTC and stored without a time zone."""

SCHEMAS = {
    "death_lines": "line_id bigint, file_name string, loaded_at timestamp_ntz, line string",
    "cause_lists": "list_name string, cause_field string, icdcode string",
    "cause_list_changes": (
        "change_id bigint, list_name string, cause_field string, icdcode string, action string"
    ),
    "states": "state_abbr string, state_name string, state_fips bigint",
    "counties": "fips bigint, county string, state string",
    "county_population": "state_abbr string, fips bigint, year int, poptot bigint",
    "population_strata": (
        "fips bigint, year int, sex string, race_group string, by_age array<bigint>"
    ),
    "county_borders": "fips bigint, neighbor_fips bigint",
    "county_changes": "old_fips bigint, new_fips bigint",
    "death_notices": (
        "notice_id bigint, certificate_id bigint, revision int, kind string, "
        "died_at timestamp_ntz, received_at timestamp_ntz, line string"
    ),
    "archive_lines": "file_name string, line_no bigint, line string",
}
