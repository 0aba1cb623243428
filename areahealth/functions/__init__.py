"""Column expressions and fixed catalogues shared by every operator."""
