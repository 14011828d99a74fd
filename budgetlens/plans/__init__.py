"""Jobs: whole reports and analyses composed from the operators, reading tables from a folder."""
