FROM ($control_totals)
