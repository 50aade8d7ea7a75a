"""Names and parameters shared by the jobs.

The label texts, rare-company lists and item-category merge below are the
values the analysis depends on; they are parameters of the functions that
use them, with these as defaults.
"""

from __future__ import annotations

# Case key of the activity event log: one case is one order item.
CASE_KEY = ["X_CASE_KEY", "EBELN", "EBELP"]
ITEM_KEY = ["EBELN", "EBELP"]

# Activity labels that set a flag, compared exactly (case and blanks count).
CREATE_LABEL = "Create Purchase Order Item"
RECEIPT_LABEL = "Record Goods Receipt"
CHANGE_LABELS = [
    "Change Confirmed Delivery Date",
    "Change Contract",
    "Change Currency",
    "Change Delivery Indicator",
    "Change Final Invoice Indicator",
    "Change Outward Delivery Indicator",
    "Change Price",
    "Change Quantity",
    "Change requested delivery date",
    "Change Storage Location",
]


def change_flag_name(label: str) -> str:
    """'Change Price' -> 'changeprice': 'change' plus the label's words, lower case, no blanks."""
    return "change" + label[len("Change "):].replace(" ", "").lower()


CHANGE_COLUMNS = [change_flag_name(label) for label in CHANGE_LABELS]
SUM_CHANGE_COLUMNS = ["sum" + c for c in CHANGE_COLUMNS]
FLAG_LABELS = {"create": CREATE_LABEL, "receive": RECEIPT_LABEL,
               **dict(zip(CHANGE_COLUMNS, CHANGE_LABELS))}

# Rare company codes merged into one level before fitting each model.
PAYMENT_RARE_COMPANIES = ["CompanyCode12", "CompanyCode13", "CompanyCode15", "CompanyCode28",
                          "CompanyCode6", "CompanyCode24", "CompanyCode27", "CompanyCode17"]
DELIVERY_RARE_COMPANIES = ["CompanyCode11", "CompanyCode12", "CompanyCode13", "CompanyCode15",
                           "CompanyCode28", "CompanyCode31", "CompanyCode32", "CompanyCode33",
                           "CompanyCode34", "CompanyCode6"]
MERGED_COMPANY = "CompanyCode0"
# Item categories merged into one level for the lead-time model.
MERGED_ITEM_CATEGORIES = [1, 3, 5]
MERGED_ITEM_CATEGORY = -1

# Payment lines invoiced in this year or earlier are left out of the classifier.
PAYMENT_YEAR_CUTOFF = 2020

# Cross-validation defaults and the class threshold.
CV_SEED = 3
CV_FOLDS = 5
CLASS_THRESHOLD = 0.5

# Extracts and the columns the downstream jobs need from each.
EXTRACTS = ["activity", "ekpo", "eban", "ekko", "ekbe", "rseg", "bkpf", "bseg", "rbkp"]
REQUIRED_COLUMNS = {
    "activity": ["_CASE_KEY", "EBELN", "EBELP", "ACTIVITY_EN", "EVENTTIME", "_LOADED"],
    "ekpo": ["EBELN", "EBELP", "BUKRS", "NETPR", "MATNR", "MATKL", "LOEKZ", "PSTYP", "WERKS"],
    "eban": ["EBELN", "EBELP", "ERNAM"],
    "ekko": ["EBELN"],
    "ekbe": ["EBELN", "EBELP"],
    "rseg": ["GJAHR", "BELNR", "EBELN", "EBELP"],
    "bkpf": ["GJAHR", "BELNR", "BUKRS", "RSEG_GJAHR", "RSEG_BELNR", "RBKPKEY"],
    "bseg": ["GJAHR", "BELNR", "BUZEI", "BUKRS", "BLDAT", "AUGDT", "ZBD1T", "SHKZG", "DMBTR"],
    "rbkp": ["GJAHR", "BELNR"],
}
# Declared types: numeric columns and load times; every other column is text.
DOUBLE_COLUMNS = ["NETPR", "MENGE", "ZBD1T", "DMBTR", "WRBTR", "RMWWR"]
INT_COLUMNS = ["PSTYP"]
TIMESTAMP_COLUMNS = ["_LOADED"]
# Date-time text columns, all in the form 'Jan 03 2022 09:00 AM'.
TIME_TEXT_COLUMNS = ["EVENTTIME", "BLDAT", "AUGDT", "BADAT", "BUDAT", "CPUDT", "AEDAT", "RETDUEDT"]
