"""Models trained on the register to impute missing values and profile houses."""
