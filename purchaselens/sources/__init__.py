"""Reading the purchase-to-pay extracts and writing marts and reports."""
