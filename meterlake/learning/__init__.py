"""Models trained with Spark ML on the balances and feature views."""
