"""Plant temperature sensors: bronze, silver and gold layers, monitors and fleet reports."""
