"""Generic DataFrame operators: panel joins and bounds, audits, medians and imputation."""
