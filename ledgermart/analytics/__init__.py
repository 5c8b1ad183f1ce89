"""Analytics on the marts: drill-downs, statements, balance and loan analysis, graphs and approximate statistics."""
