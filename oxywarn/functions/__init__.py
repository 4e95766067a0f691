"""Column expressions and array functions for the operators. None of them triggers a Spark job."""
