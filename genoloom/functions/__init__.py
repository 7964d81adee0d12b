"""Column expressions: ids, genotypes, p-values, uploads and packed dosage vectors."""
