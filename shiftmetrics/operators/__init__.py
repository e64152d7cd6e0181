"""DataFrame operators: current rows, staffing, cleaning, hourly, daily, scorecard,
calendar, forecast and roster-plan jobs, each a function of DataFrames."""
