"""The jobs. Each is a function of (spark, folder of tables or LoanBook, ...) that
returns a DataFrame."""
