SELECT * FROM headline_figures
