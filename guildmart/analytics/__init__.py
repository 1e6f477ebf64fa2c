"""Customer, sales and fulfilment reports that supplement the monthly marts."""
