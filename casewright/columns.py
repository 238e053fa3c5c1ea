"""Column names of an adverse-event sheet, and the grouping keys used by the jobs."""

CASE_ID = "safetyreportid"
RECEIVED = "receivedate"
SERIOUS = "serious"
AGE = "patient_patientonsetage"
SEX = "patient_patientsex"
COUNTRY = "occurcountry"
REACTION = "patient_reaction_reactionmeddrapt"
OUTCOME = "patient_reaction_reactionoutcome"

# The six seriousness criteria, in report order.
CRITERIA = (
    "seriousnessdeath",
    "seriousnesslifethreatening",
    "seriousnesshospitalization",
    "seriousnessdisabling",
    "seriousnesscongenitalanomali",
    "seriousnessother",
)

# Input columns used to build reports. Only the case id is required.
CORE_COLUMNS = (
    CASE_ID,
    RECEIVED,
    SERIOUS,
    AGE,
    SEX,
    COUNTRY,
    REACTION,
    OUTCOME,
    *CRITERIA,
)

AGE_UNIT = "patient_patientonsetageunit"
VERSION = "safetyreportversion"
VERSION_RECEIVED = "receiptdate"
SENT = "transmissiondate"
DUPLICATE_OF = "duplicate_of"

# Row order in the source sheet. Must be unique within a scope; independent of storage or ingestion order.
ROW_SEQ = "row_seq"

# Optional array column of a scope or request, listing the core columns missing from its source sheet.
MISSING_COLUMNS = "missing_columns"

PRODUCT_KEY = ("product",)
CASE_KEY = (CASE_ID, *PRODUCT_KEY)

# Composite keys that identify a drafted report and a section within it.
REPORT_KEY = ("run_id", "report_id")
SECTION_KEY = (*REPORT_KEY, "section_ord")
