WITH fact AS {{order_fact}} FROM {{daily_figures}}
