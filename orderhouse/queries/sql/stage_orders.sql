{{typed_records}}
