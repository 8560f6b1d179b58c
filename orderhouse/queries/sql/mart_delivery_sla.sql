{{delivery_sla}}
