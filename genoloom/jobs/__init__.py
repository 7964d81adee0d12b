"""End-to-end jobs: each reads its inputs, runs the operators, writes its outputs and reports the results."""
