"""Statistics and rankings of the housing stock, nationally and by region."""
