"""Dashboard data: page datasets, drill-downs, saved views and role-based access."""
