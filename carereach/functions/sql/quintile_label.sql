(['Q1 (Most Underserved)', 'Q2', 'Q3', 'Q4', 'Q5 (Best Served)'])[$1]
