"""Default ICD-10 code lists and state codes, used when a study does not provide its own."""

from vitalgrid.functions.causes import (
    BENZO,
    OPIOID,
    OVERDOSE,
    PENDING,
    UNSPECIFIED,
    CodeList,
)

# ICD-10 underlying-cause codes for drug poisoning, by intent.
_POISONING_CODES_BY_INTENT = {
    "intent_accident": ("X40", "X41", "X42", "X43", "X44"),
    "intent_self_harm": ("X60", "X61", "X62", "X63", "X64"),
    "intent_assault": ("X85",),
    "intent_undetermined": ("Y10", "Y11", "Y12", "Y13", "Y14"),
}

# The opioid list covers opium, heroin, other opioids, methadone, other synthetic narcotics and
# unspecified narcotics. T405 (cocaine) is excluded.
ICD10_LISTS = (
    CodeList(OVERDOSE, underlying=sum(_POISONING_CODES_BY_INTENT.values(), ())),
    *(
        CodeList(name, underlying=codes)
        for name, codes in _POISONING_CODES_BY_INTENT.items()
    ),
    CodeList(PENDING, underlying=("R99",)),
    CodeList(OPIOID, contributing=("T400", "T401", "T402", "T403", "T404", "T406")),
    CodeList(BENZO, contributing=("T424",)),
    CodeList(UNSPECIFIED, contributing=("T509",)),
)

# Postal abbreviation, name and FIPS code for the 50 states and the District of Columbia.
US_STATES = (
    ("AL", "Alabama", 1),
    ("AK", "Alaska", 2),
    ("AZ", "Arizona", 4),
    ("AR", "Arkansas", 5),
    ("CA", "California", 6),
    ("CO", "Colorado", 8),
    ("CT", "Connecticut", 9),
    ("DE", "Delaware", 10),
    ("DC", "District of Columbia", 11),
    ("FL", "Florida", 12),
    ("GA", "Georgia", 13),
    ("HI", "Hawaii", 15),
    ("ID", "Idaho", 16),
    ("IL", "Illinois", 17),
    ("IN", "Indiana", 18),
    ("IA", "Iowa", 19),
    ("KS", "Kansas", 20),
    ("KY", "Kentucky", 21),
    ("LA", "Louisiana", 22),
    ("ME", "Maine", 23),
    ("MD", "Maryland", 24),
    ("MA", "Massachusetts", 25),
    ("MI", "Michigan", 26),
    ("MN", "Minnesota", 27),
    ("MS", "Mississippi", 28),
    ("MO", "Missouri", 29),
    ("MT", "Montana", 30),
    ("NE", "Nebraska", 31),
    ("NV", "Nevada", 32),
    ("NH", "New Hampshire", 33),
    ("NJ", "New Jersey", 34),
    ("NM", "New Mexico", 35),
    ("NY", "New York", 36),
    ("NC", "North Carolina", 37),
    ("ND", "North Dakota", 38),
    ("OH", "Ohio", 39),
    ("OK", "Oklahoma", 40),
    ("OR", "Oregon", 41),
    ("PA", "Pennsylvania", 42),
    ("RI", "Rhode Island", 44),
    ("SC", "South Carolina", 45),
    ("SD", "South Dakota", 46),
    ("TN", "Tennessee", 47),
    ("TX", "Texas", 48),
    ("UT", "Utah", 49),
    ("VT", "Vermont", 50),
    ("VA", "Virginia", 51),
    ("WA", "Washington", 53),
    ("WV", "West Virginia", 54),
    ("WI", "Wisconsin", 55),
    ("WY", "Wyoming", 56),
)
