"""The travel marts, loads, reports and daily workflows, composed from the operators."""
