"""Purchase-to-pay analytics on Spark.

The package turns raw purchasing extracts (order items, requisitions, an
activity event log, invoice lines, accounting documents and payment lines)
into two analysis marts and two fitted models:

* the delivery mart: days from creating an order item to its first goods
  receipt, with change counts, item attributes and requester;
* the payment mart: payment timeliness of every payment line, with the
  aggregated delivery facts of the invoice it pays;
* an early-payment logistic classifier and a lead-time least-squares model,
  with cross-validation, confusion counts, ROC curves and AUC.

Every function takes and returns Spark DataFrames, so the work runs on the
cluster; only model-sized results (coefficients, Gram matrices, a handful of
metrics) reach the Spark driver.
"""

__all__ = ["constants", "session"]
