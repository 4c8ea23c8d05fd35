[as_number(digits) FOR digits IN [replace($1, ',', '')]][1]
