"""Column expressions shared by the loaders, cleansers and dimensions."""
