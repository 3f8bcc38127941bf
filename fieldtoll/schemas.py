"""Column names and types for the loss, quarantine and farmer registry tables."""

RECORD_TYPES = {
    "year": "bigint",
    "event_date_start": "date",
    "event_date_end": "date",
    "province": "string",
    "municipality": "string",
    "psgc_code": "string",
    "commodity": "string",
    "disaster_type_raw": "string",
    "disaster_category": "string",
    "disaster_name": "string",
    "area_partially_damaged_ha": "double",
    "area_totally_damaged_ha": "double",
    "area_total_affected_ha": "double",
    "farmers_affected": "bigint",
    "volume_loss_mt": "double",
    "losses_php_production_cost": "double",
    "losses_php_farm_gate": "double",
    "losses_php_grand_total": "double",
    "sanitation_remarks": "string",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)

# Rejected rows extend the record schema with the source row number and rejection reason.
REJECT_TYPES = {**RECORD_TYPES, "source_row_number": "bigint", "error_reason": "string"}
REJECT_COLUMNS = tuple(REJECT_TYPES)

START_DATE = "event_date_start"
END = "event_date_end"
GRAND_TOTAL = "losses_php_grand_total"
TOTAL_AREA = "area_total_affected_ha"

# Municipality names are not unique across provinces, so a place needs a composite key.
PLACE_COLUMNS = ("province", "municipality")
LABEL_COLUMNS = ("commodity", "disaster_type_raw", "disaster_category", "disaster_name")
TEXT_COLUMNS = (*PLACE_COLUMNS, *LABEL_COLUMNS)
AREA_COLUMNS = ("area_partially_damaged_ha", "area_totally_damaged_ha", TOTAL_AREA)
LOSS_COMPONENT_COLUMNS = ("losses_php_production_cost", "losses_php_farm_gate")
LOSS_COLUMNS = (*LOSS_COMPONENT_COLUMNS, GRAND_TOTAL)
MEASURE_COLUMNS = (*AREA_COLUMNS, "farmers_affected", "volume_loss_mt", *LOSS_COLUMNS)
MAP_MEASURE_COLUMNS = (
    GRAND_TOTAL,
    "farmers_affected",
    *AREA_COLUMNS,
    *LOSS_COMPONENT_COLUMNS,
)

# Dashboard filters compare these columns in uppercase. The loss table stores uppercase copies
# and is partitioned by event start year, which enables data skipping and partition pruning.
TEXT_FILTER_COLUMNS = (
    *PLACE_COLUMNS,
    "disaster_category",
    "disaster_name",
    "commodity",
)
SEARCH_KEYS = {name: f"{name}_upper" for name in TEXT_FILTER_COLUMNS}
START_YEAR = "start_year"
DATA_SKIPPING_COLUMNS = (START_YEAR, *SEARCH_KEYS.values())

# Every loaded row is tagged with its source file and its position in that file.
LINEAGE_COLUMNS = ("file_id", "row_no")
# Columns that jobs add to the loss table. They are not part of the required input schema.
METADATA_COLUMNS = (
    "record_id",
    "loaded_at",
    *LINEAGE_COLUMNS,
    "source_row_number",
    "replaced_records",
    "copies",
    *DATA_SKIPPING_COLUMNS,
    "batch_id",
)

QUARANTINE_REQUIRED_COLUMNS = (
    "year",
    START_DATE,
    END,
    *PLACE_COLUMNS,
    "commodity",
    "disaster_category",
    "disaster_name",
    *AREA_COLUMNS,
    "farmers_affected",
    *LOSS_COLUMNS,
    "source_row_number",
    "error_reason",
)
QUARANTINE_COLUMNS = (
    *QUARANTINE_REQUIRED_COLUMNS,
    "disaster_type_raw",
    "sanitation_remarks",
)

REGISTRY_MEASURE_COLUMNS = ("registered_rice_farmers", "total_declared_rice_area_ha")
REGISTRY_COLUMNS = (*PLACE_COLUMNS, *REGISTRY_MEASURE_COLUMNS)
REGISTRY_TYPES = dict(zip(REGISTRY_COLUMNS, ("string", "string", "bigint", "double")))

# Sheet name and headers of a loss workbook, spelt exactly as in the field offices' template.
LOSS_SHEET_NAME = "Consolidated 2010 - Present"
LOSS_SHEET_HEADER_ROW = 2
LOSS_SHEET_HEADERS = {
    "year_original": "YEAR (DATE OF OCCURENCE)",
    "date_range_str": "ACTUAL DATE OF OCCURENCE",
    "province": "PROVINCE AFFECTED",
    "municipality": "MUNICIPALITY AFFECTED",
    "commodity": "COMMODITY",
    "disaster_type_raw": "DISASTER TYPE",
    "disaster_category": "HYDROMETEOROLOGICAL EVENTS / GENERAL DISASTER EVENTS",
    "disaster_name": "NAME OF DISASTER",
    "area_totally_damaged_ha": (
        "Totally Damaged (AREA AFFECTED (HA.) / MORTALITY HEADS / NO. OF UNITS AFFECTED)"
    ),
    "area_partially_damaged_ha": (
        "Partially Damaged (AREA AFFECTED (HA.) / MORTALITY HEADS / NO. OF UNITS AFFECTED)"
    ),
    "area_total_affected_ha": (
        "TOTAL (AREA AFFECTED (HA.) / MORTALITY HEADS / NO. OF UNITS AFFECTED)"
    ),
    "farmers_affected": "NUMBER OF FARMERS AFFECTED",
    "losses_php_grand_total": "GRAND TOTAL",
    "losses_php_production_cost": "Total Value (Based on Cost of Production / Inputs)",
    "losses_php_farm_gate": "Total Value - Based on Farm Gate Price",
    "volume_loss_mt": "Volume (MT) - Based on Farm Gate Price",
}
LOSS_SHEET_COLUMNS = tuple(LOSS_SHEET_HEADERS)

# The headers on the first row of a provincial registry workbook.
REGISTRY_SHEET_HEADERS = {
    "place_name": "Municipality/Brgy",
    "farmer_count": "Count of Rice Farmers",
    "rice_area": "Total Declared Rice Area",
}
