"""Sales leads from dealer CRMs and marketplaces, with their consumers, teams and activities."""
