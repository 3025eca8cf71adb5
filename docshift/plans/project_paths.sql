SELECT _id.k AS source_key, _id.a AS stay_instant, v.h AS hotel_raw, v.a AS modified_instant FROM rate_push_docs
