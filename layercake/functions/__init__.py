"""Column rules: Column -> Column expressions that run inside whole-stage codegen."""
